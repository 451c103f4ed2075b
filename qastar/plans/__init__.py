"""Spark plans for the models, one module per layer, and the analyses over them."""
