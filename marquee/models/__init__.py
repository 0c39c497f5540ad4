"""Estimation and recommendation models trained on the chain's own data."""
