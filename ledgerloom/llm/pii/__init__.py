"""PII detection and redaction using fixed patterns and a weakly supervised span classifier."""
