"""Title listings: card typing, list chains and how they end, the crawled catalogue."""

from quarry.plans import titles
from tests.pages import ts

SCHEMA = "page_id bigint, url string, fetched_at timestamp, status int, html string"
ROOT = "https://t.test/search/title/?groups=L&sort=gross,desc"


def card(rank="1.", name="Salt &amp; Stone", year="(II) (2019)", runtime="142 min", genre="\nAction, Drama  ",
         rating="8.4", votes="1,204,331"):
    parts = ['<div class="lister-item-content"><h3 class="lister-item-header">']
    if rank is not None:
        parts.append(f'<span class="lister-item-index unbold text-primary">{rank}</span>')
    parts.append(f'<a href="/title/x/">{name}</a>')
    if year is not None:
        parts.append(f'<span class="lister-item-year text-muted unbold">{year}</span>')
    parts.append("</h3><p>")
    if runtime is not None:
        parts.append(f'<span class="runtime">{runtime}</span>')
    parts.append(f'<span class="genre">{genre}</span></p><strong>{rating}</strong>')
    parts.append(f'<p class="sort-num_votes-visible">\n<span>Votes:</span>\n<span>{votes}</span>\n</p></div>')
    return "".join(parts)


def page(cards, next_href=None):
    link = f'<a href="{next_href}" class="lister-page-next next-page">Next</a>' if next_href else ""
    return f"<html><body><div>{link}</div>{''.join(cards)}</body></html>"


def url(start):
    return f"{ROOT}&start={start}&ref_=adv_nxt"


def test_card_typing(spark):
    pages = spark.createDataFrame([(1, url(1), ts(1, 1), 200, page([
        card(),
        card(rank="12.", year="(2001)", runtime=None, rating="-", votes=""),
        card(rank=None, name="  The Spaced  "),
    ]))], SCHEMA)
    recs = {r.card_no: r for r in titles.records(titles.parse_title_pages(pages)).collect()}
    a = recs[0]
    assert (a.rank, a.name, a.release_year, a.duration_in_min, a.genre, a.rating, a.vote_count) == \
        (1, "Salt & Stone", 2019, 142, "Action, Drama", "8.4", 1204331)
    b = recs[1]
    assert b.rank == 12 and b.release_year == 2001 and b.duration_in_min is None and b.vote_count is None
    assert b.rating == "-"
    assert recs[2].rank is None and recs[2].name == "  The Spaced  "


def test_chain_ends_and_catalogue_positions(spark):
    rows = [
        (1, url(1), ts(1, 1), 200, page([card("1."), card("2.")], "?groups=L&sort=gross,desc&start=51&ref_=adv_nxt")),
        (2, url(51), ts(1, 2), 200, page([card("3."), card(rank="x")], url(101))),
        (3, url(101), ts(1, 3), 200, page([card("4.")], url(51))),         # cycle back
        (4, ROOT.replace("L", "M") + "&start=1", ts(1, 4), 200, page([card("1.")], "/gone")),  # dangling
        (5, ROOT.replace("L", "N") + "&start=1", ts(1, 5), 503, "busy"),  # error page
        (6, ROOT.replace("L", "P") + "&start=1", ts(1, 6), 200, page([card("1.")])),          # last
        (7, url(51), ts(1, 0), 200, page([card("9.")])),                  # older copy of start=51
    ]
    pages = spark.createDataFrame(rows, SCHEMA)
    parsed = titles.parse_title_pages(pages)
    nodes = titles.standing_pages(parsed)
    chains = titles.list_chains(parsed, nodes=nodes)
    per_seed = {}
    for r in chains.collect():
        per_seed.setdefault(r.seed_url, {})[r.url] = r.depth
    assert per_seed[url(1)] == {url(1): 0, url(51): 1, url(101): 2}
    cat = sorted((r.seed_url == url(1), r.position, r.rank) for r in titles.catalog_rows(parsed).collect()
                 if r.seed_url == url(1))
    assert [(p, k) for _, p, k in cat] == [(0, 1), (1, 2), (2, 3), (3, 4)]


def test_merge_points_unvisited_links_and_rank_gaps(spark, scratch):
    seed_a, seed_b = url(1), ROOT.replace("L", "M") + "&start=1"
    tail = url(201)
    rows = [
        (1, seed_a, ts(2, 1), 200, page([card("1."), card("3.")], url(101))),
        (2, url(101), ts(2, 2), 200, page([card("3."), card("5.")], tail)),   # 3 repeated; 2 and 4 missing
        (3, seed_b, ts(2, 3), 200, page([card("1.")], tail)),                 # joins seed_a's tail
        (4, tail, ts(2, 4), 200, page([card("6.")], url(301))),              # url(301) never stored
        (5, url(401), ts(2, 5), 404, page([card("9.")], url(501))),          # error page: its link is not read
    ]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/title_pages.parquet")
    merges = {r.url: (r.n_seeds, r.seeds) for r in titles.chain_merge_points(spark, scratch).collect()}
    assert merges == {tail: (2, sorted([seed_a, seed_b]))}
    assert {r.page_id: r.target for r in titles.unvisited_links(spark, scratch).collect()} == {4: url(301)}
    gaps = {r.seed_url: (r.max_rank, r.missing, r.repeated) for r in titles.catalog_rank_gaps(spark, scratch).collect()}
    assert gaps == {seed_a: (6, [2, 4], [3]), seed_b: (6, [2, 3, 4, 5], [])}
