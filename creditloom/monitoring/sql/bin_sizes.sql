-- How many values of a list lie in each bin between the neighbouring "cuts".
list_transform(range(1, len(cuts)), lambda bin_no: len(list_filter($value, lambda item:
    item >= cuts[bin_no] AND (item < cuts[bin_no + 1] OR (bin_no + 1 = len(cuts) AND item = cuts[bin_no + 1]))
)))
