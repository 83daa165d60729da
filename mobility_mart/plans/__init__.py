"""Multi-step pipelines that build, publish and maintain tables."""
