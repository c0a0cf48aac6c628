"""End-to-end jobs that chain operators, store results and report what they did."""
