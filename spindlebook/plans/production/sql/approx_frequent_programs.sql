SELECT ent_code, program, count(*) AS est_cycles, sum(count(*)) OVER (PARTITION BY ent_code)::BIGINT AS total_cycles
FROM cycles
WHERE ent_code IS NOT NULL AND program IS NOT NULL
GROUP BY ent_code, program
QUALIFY est_cycles * 20 >= total_cycles
