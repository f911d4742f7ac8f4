"""End-to-end jobs: each reads a landing folder, runs the operators and returns a DataFrame."""
