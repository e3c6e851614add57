-- The distinct 0, 0.1, ..., 1 quantiles of a sorted list.
list_sort(list_distinct(list_transform(
    list_transform(range(11), lambda step: step * (len($value) - 1)),
    lambda tenths: $value[tenths // 10 + 1]
        + ($value[(tenths + 9) // 10 + 1] - $value[tenths // 10 + 1]) * (tenths % 10 / 10)
)))
