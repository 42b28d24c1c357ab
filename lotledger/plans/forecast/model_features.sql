-- uses: complete_histories
SELECT *, (dense_rank() OVER (ORDER BY fsa) - 1)::INTEGER AS fsa_index,
       (SELECT 5 + count(DISTINCT fsa) FROM complete_histories)::INTEGER AS n_features
FROM complete_histories
