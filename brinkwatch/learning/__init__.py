"""Model training, comparison and calibration."""
