"""Spark ML stages and recipes for fitting, tuning, saving and loading models."""
