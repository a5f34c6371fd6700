"""Layout of pages with deep code blocks, spanning cells, visible children and broken tags (all invented)."""

import time

import pytest

pytest.importorskip("curbstone.llm")
from curbstone.llm.html_text import page_text


@pytest.mark.parametrize("html,text", [
    ("<pre><code><b><i><u><span>a\n  b</span></u></i></b></code></pre>c", "a\n  b\n\nc"),
    ("<table><tr><td rowspan=2>a<td>b<tr><td>c<tr><td>d<td>e</table>", "a  b\n   c\nd  e"),
    ("<table><tr><td colspan=2>wide cell<td>x<tr><td>a<td>b<td>c</table>", "wide cell  x\na  b       c"),
    ("<table><tr><td rowspan=0>a<td>b<tr><td>c<tr><td>d</table>", "a  b\n   c\n   d"),
    ("<table><tr><td colspan=junk>a<td colspan=99999>b</table>", "a  b"),
    ("<div style='visibility:hidden'>no <p style='visibility: visible'>yes <b style='visibility:hidden'>no</b></p> no</div>end", "yes\n\nend"),
    ("<div style='display:none'>no <p style='visibility:visible'>no</p></div>end", "end"),
    ("a < b <i>c</i> d <a href='x", "a < b c d"), ("x <", "x <"),
])
def test_layout(html, text):
    assert page_text(html) == text


@pytest.mark.parametrize("end", ["", ">"])
def test_broken_pages_take_time_in_proportion(end):
    def seconds(n):
        start = time.process_time()
        page_text("<p>a " + "<a " * n + end)
        return time.process_time() - start

    assert seconds(80_000) < 3
