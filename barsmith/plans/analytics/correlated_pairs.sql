SELECT * FROM linked_pairs
