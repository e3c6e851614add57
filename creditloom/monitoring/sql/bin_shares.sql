-- Each bin's share of a list of bin sizes.
list_transform($value, lambda size: if(size = 0, 1e-6, size / list_sum($value)))
