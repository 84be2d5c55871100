"""End-to-end jobs that read inputs, run several analyses and write the results."""
