"""Job chains that tie the operators to stored inputs and outputs."""
