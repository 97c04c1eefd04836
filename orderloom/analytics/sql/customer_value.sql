SELECT *, (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INTEGER AS spend_quintile
FROM ${recency_frequency_spend}
