"""Machine learning models trained on shop and web behaviour."""
