with texts as (
    select coalesce(lang, '') as lang, coalesce(source, '') as source, row_number() over () as text_no,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as text
    from documents
), found as (
    select lang, source, text_no, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) as term from texts
), kept as (
    select lang, term, count(*) as n from found group by all having count(distinct text_no) >= 10
), langs as (
    select lang, count(*) as v, sum(n) as total from kept group by lang
), seen as (
    select lang, source, term, count(*) as n from found semi join kept using (lang, term) group by all
), sources as (
    select lang, source, coalesce(v, 0) as v, coalesce(total, 0) as lang_total,
           coalesce((select sum(n) from seen s where s.lang = t.lang and s.source = t.source), 0) as total
    from (select distinct lang, source from texts) t left join langs using (lang)
), points as (
    select g.lang, g.source, k.term, coalesce(s.n, 0) as n,
           (1 + 1000000000::hugeint * (coalesce(s.n, 0) + 2) // (g.total + 2 * g.v))::bigint as p,
           (1 + 1000000000::hugeint * (k.n + 2) // (g.lang_total + 2 * g.v))::bigint as q
    from sources g join kept k using (lang) left join seen s on s.lang = g.lang and s.source = g.source and s.term = k.term
), pairs as (
    select a.lang, a.source, b.source as item, sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)) as value
    from points a join points b on a.lang = b.lang and a.term = b.term and a.source <> b.source group by all
), results as (
    select a.lang, a.source, 'pair' as part, b.source as item, coalesce(p.value, 0)::bigint as value
    from sources a join sources b on a.lang = b.lang and a.source <> b.source
    left join pairs p on p.lang = a.lang and p.source = a.source and p.item = b.source
    union all
    select lang, source, 'term', term, (p - q) * (p - q) // (p + q) from points where n > 0 and p > q
)
select *, (row_number() over (partition by lang, source, part order by value desc, item))::int as rank
from results qualify part = 'pair' or rank <= 10
