"""Datasets published from the final recommendations: dealer rate sheets and the rate history."""
