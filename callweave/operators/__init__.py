"""DataFrame operators of the call-capture rebuild."""
