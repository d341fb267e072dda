"""Entry points that orchestrate multiple jobs against one state directory."""
