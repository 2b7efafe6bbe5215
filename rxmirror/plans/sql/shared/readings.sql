list_transform([${numbers}], ${read_number}) AS n,
list_transform([${times}], ${read_time}) AS t
