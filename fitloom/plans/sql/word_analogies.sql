WITH units AS (
    SELECT word, unnest(range(32)) AS axis, unnest(v) / sqrt(list_sum([x * x FOR x IN v])) AS x
    FROM (SELECT word, vector::DOUBLE[] AS v FROM lexicon)
    WHERE len(v) = 32 AND len([x FOR x IN v IF isfinite(x)]) = 32 AND len([x FOR x IN v IF x <> 0]) > 0
), questions(question, asked, answers) AS (
    VALUES ('woman+king-man', ['woman', 'king', 'man'], 5), ('girl+father-boy', ['girl', 'father', 'boy'], 3)
), targets AS (
    SELECT question, asked, answers, axis, sum(CASE WHEN word = asked[3] THEN -x ELSE x END) AS t
    FROM questions JOIN units ON list_contains(asked, word) GROUP BY ALL HAVING count(*) = 3
), scored AS (
    SELECT question, answers, word, sum(x * t) / sqrt(sum(t * t)) AS cosine
    FROM targets JOIN units USING (axis) WHERE NOT list_contains(asked, word) GROUP BY ALL HAVING sum(t * t) > 0
)
SELECT question, row_number() OVER (PARTITION BY question ORDER BY round(cosine, 9) DESC, word)::INT AS answer_rank,
       word, cosine
FROM scored
QUALIFY answer_rank <= answers
