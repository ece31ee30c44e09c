"""Column expressions shared by the jobs: classification, exact money sums and
ratios, and positions within large groups."""
