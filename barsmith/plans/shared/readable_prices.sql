list_filter(
    [list_transform(string_split(rtrim(bar_text, ','), ','), $number)],
    lambda fields: len(fields) = 4 AND list_count(fields) = 4
)[1]
