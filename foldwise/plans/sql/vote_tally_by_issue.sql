SELECT country, coalesce(issue, '(none)') AS issue, count(*) FILTER (vote = 'yes') AS n_yes,
    count(*) FILTER (vote = 'abstain') AS n_abstain, count(*) FILTER (vote = 'no') AS n_no,
    count(*) FILTER (vote IS NULL OR vote NOT IN ('yes', 'abstain', 'no')) AS n_other
FROM (SELECT DISTINCT * FROM roll_call_votes)
LEFT JOIN (SELECT DISTINCT * FROM roll_call_issues WHERE issue IS NOT NULL) USING (rcid)
GROUP BY ALL
