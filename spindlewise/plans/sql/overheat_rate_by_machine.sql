SELECT *, CAST(row_number() OVER (ORDER BY rate DESC, labelled DESC, machine_id) AS INTEGER) AS rank
FROM (SELECT machine_id, count(*) AS labelled, sum(overheat) AS overheats, sum(overheat) / count(*) AS rate
      FROM labelled GROUP BY machine_id)
