"""Approximate maximum inner product search (MIPS) over balanced posting lists (Chen et al., 2021)."""
