"""Table operators: pure DataFrame-to-DataFrame functions."""
