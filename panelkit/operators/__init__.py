"""Study-agnostic DataFrame-to-DataFrame operators."""
