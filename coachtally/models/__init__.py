"""Distributed models for prediction, segmentation and adjusted comparisons."""
