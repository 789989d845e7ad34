"""End-to-end batch jobs that connect operators to stored inputs and outputs."""
