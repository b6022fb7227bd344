"""Generic DataFrame operators: history, expectations, reshaping, metric views and more."""
