"""Revenue analyses: growth, concentration by rider and attribution to trips."""
