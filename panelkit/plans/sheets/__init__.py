"""Scoring, data quality and intervention analysis for bedside sheets (one file per child and stay)."""
