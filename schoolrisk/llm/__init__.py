"""Operators that clean, deduplicate, mix and tokenise text for model training."""
