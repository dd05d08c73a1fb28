"""DataFrame operators of the ticket pipeline: DataFrame in, DataFrame out."""
