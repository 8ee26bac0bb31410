"""Alignment and cleaning of the station logger history used for model training."""
