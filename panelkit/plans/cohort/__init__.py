"""The saved cohort: five long-format tables and the derived daily and per-case analysis tables."""
