"""PII detection using strict patterns, plus a trained character-level tagger for what they miss."""
