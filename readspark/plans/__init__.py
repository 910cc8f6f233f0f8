"""End-to-end jobs that validate inputs, run the operators, write outputs and report problems."""
