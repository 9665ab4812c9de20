"""The wide registry export (one row per submitted form) and the long tables derived from it."""
