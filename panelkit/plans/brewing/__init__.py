"""Analysis of monthly brewing reports to estimate sugar usage per pound of malt."""
