SELECT column_name, dtype, count(*) AS failures FROM field_states WHERE state = 'uncastable'
GROUP BY ALL
