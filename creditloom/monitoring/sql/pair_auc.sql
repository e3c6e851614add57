-- The AUC by its definition: over all pairs of a list of default scores and "good_scores".
list_sum(list_transform($value, lambda bad:
    list_avg(list_transform(good_scores, lambda good: sign(bad - good) / 2 + 0.5))
)) / len($value)
