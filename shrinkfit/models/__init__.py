"""Rating predictors, their tuning and evaluation, and the recommenders built on them."""
