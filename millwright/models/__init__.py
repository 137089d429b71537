"""Trainable models: preprocessing, forests and smaller statistical models."""
