"""Readers for the landed feed, postcode lists and the fuel lookup."""
