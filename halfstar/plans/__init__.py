"""End-to-end jobs that run the operators on stored inputs and write the results."""
