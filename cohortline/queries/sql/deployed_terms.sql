-- The deployed models' terms, each with what it adds to the log-odds per unit above its centre.
SELECT *, weight / if(spread = 0, 1, spread) AS slope FROM model_terms
