"""Inputs and outputs: table loading, landed-file parsing and the layer catalog."""
