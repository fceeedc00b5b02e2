"""Attribute a seller's leaked case orders to its apps, with priors from history and posteriors from current cases."""
