with recursive worded as (
    select doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) as words
    from documents
), placed as (
    select doc_id, len(words) as n_words, unnest(words) as word, generate_subscripts(words, 1) as place from worded
), shingles as materialized (
    select distinct doc_id, concat_ws(' ', word, lead(word) over text, lead(word, 2) over text) as shingle
    from placed window text as (partition by doc_id order by place)
    qualify place <= greatest(n_words - 2, 1)
), sizes as materialized (
    select doc_id, count(shingle) as n_shingles from documents left join shingles using (doc_id) group by doc_id
), common as (
    select a.doc_id as a, b.doc_id as b, count(*) as n from shingles a join shingles b using (shingle) group by all
), links as materialized (
    select a, b from common join sizes x on x.doc_id = a join sizes y on y.doc_id = b
    where 100 * n >= 90 * (x.n_shingles + y.n_shingles - n)
), reached(doc_id, other) as (
    select doc_id, doc_id from documents union select doc_id, b from reached join links on a = other
)
select doc_id, n_shingles, min(other) as component_id from sizes join reached using (doc_id) group by all
