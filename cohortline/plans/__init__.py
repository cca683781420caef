"""End-to-end jobs that compose sources, operators and models, and take their paths as arguments."""
