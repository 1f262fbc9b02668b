"""Race plans: generate candidates for each request, score them and select a pair."""
