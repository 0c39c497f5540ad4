SELECT * FROM union_history
