SELECT *,
    lag(next_offset) OVER (PARTITION BY consumer_group, topic, partition_id ORDER BY commit_id) AS previous_offset,
    previous_offset - next_offset AS offsets_rewound
FROM consumer_commits QUALIFY offsets_rewound > 0
