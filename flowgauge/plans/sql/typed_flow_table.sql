SELECT day, count(*) AS n_flows,
       sum(76 - list_count(feature_numbers) - len([
           t FOR t IN feature_texts IF regexp_full_match(t, '(?i) *(nan|[+-]?inf(inity)?) *')
       ]))::BIGINT AS n_null_values,
       count(*) FILTER (usable) AS n_usable,
       coalesce(sum(features[2]), 0) AS total_packets
FROM read_flows
GROUP BY day
