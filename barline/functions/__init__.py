"""Column helpers and small numeric kernels used inside grouped functions."""
