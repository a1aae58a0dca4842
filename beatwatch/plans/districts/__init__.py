"""District-level comparisons of crime with violence, offender and other datasets."""
