SELECT id_salon, (sale_date - back::INT)::TIMESTAMP AS span_start,
       (sale_date - back::INT + 7)::TIMESTAMP AS span_end,
       count(*) AS sale_count, sum(total) AS revenue, max(total) AS largest_sale
FROM (SELECT *, unnest(range(7)) AS back FROM sales)
GROUP BY ALL
