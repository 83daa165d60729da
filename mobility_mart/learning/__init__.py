"""Prediction and segmentation. Predictive models train on pre-cutoff data and score the rest."""
