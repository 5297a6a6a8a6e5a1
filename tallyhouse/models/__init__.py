"""Statistical models trained on warehouse data."""
