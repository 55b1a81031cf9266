"""Machine learning on panel data: features, boosted trees, tuning, calibration, attribution and other models."""
