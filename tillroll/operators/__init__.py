"""Reusable distributed operators: exact global ranking and tiling, histograms, frequency sketches."""
