SELECT seq_no, (r - 1) // 10 AS batch_no, CAST((r - 1) % 10 AS INTEGER) AS pos
FROM (SELECT seq_no, row_number() OVER (ORDER BY seq_no) AS r FROM ({usable_pairs}) WHERE split = 'train')
