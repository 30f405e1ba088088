"""Match a host's equivalence classes against a page to validate nesting, find text slots and locate the article."""

from collections import defaultdict
from collections.abc import Iterator, Mapping

from fundloom.llm.html_tokens import Kind, Tokens

# The article is the innermost container holding at least this fraction of the page-specific text.
ARTICLE_SHARE = 0.7
# Weight of text in repeated records, such as comments or teasers, when computing that fraction.
RECORD_WEIGHT = 0.1
# Minimum tokens for a repeated class to count as a record. Requiring two elements excludes plain paragraphs.
RECORD_TOKENS = 4
# A slot with at least this link density is treated as a menu.
MENU_LINK_SHARE = 0.8


class Layout:
    """Page layout derived from a role-to-class mapping. If there are no classes, all text is slot text."""

    def __init__(self, page: Tokens, class_by_role: Mapping[int, int]) -> None:
        self.page = page
        self.classes = [class_by_role.get(role) for role in page.roles]
        sequences = defaultdict(list)
        for role, class_id in zip(page.roles, self.classes, strict=True):
            if class_id is not None:
                sequences[class_id].append(role)
        self.orders = {
            class_id: list(dict.fromkeys(roles))
            for class_id, roles in sequences.items()
        }
        repeats = {
            class_id: len(roles) // len(self.orders[class_id])
            for class_id, roles in sequences.items()
        }
        self.invalid = {
            class_id
            for class_id, roles in sequences.items()
            if roles != self.orders[class_id] * repeats[class_id]
        }
        self.records = {
            class_id
            for class_id, order in self.orders.items()
            if repeats[class_id] > 1 and len(order) >= RECORD_TOKENS
        }
        self.in_record = list(self._nest())
        self.parents = _parent_indices(page.kinds)
        self.own_text = self._own_text()

    def vote(self) -> int | None:
        """Return the role of this page's best candidate for the article container.

        Return None if there is no candidate, or if its text is mostly template text, which indicates that the host's
        pages are duplicates of one article.
        """
        if (article_index := self._article()) is None:
            return None
        scores = [
            0 if class_id is None else -chars
            for class_id, chars in zip(self.classes, self.page.chars, strict=True)
        ]
        for i in self.own_text:
            scores[i] = self.page.chars[i]
        return (
            self.page.roles[article_index]
            if self._summed_upwards(scores)[article_index] > 0
            else None
        )

    def main_text(self, article_role: int | None) -> str:
        """Extract slot text from the ``article_role`` container, falling back to the page's best candidate if absent.

        If the container has no headline, the nearest preceding headline is prepended.
        """
        roles, kinds = self.page.roles, self.page.kinds
        if article_role not in roles:
            if (fallback_index := self._article()) is None:
                return ""
            article_role = roles[fallback_index]
        in_article = self._passed_downwards([role == article_role for role in roles])
        selected = {i for i in self.own_text if in_article[i]}
        headlines = [
            i for i in self.own_text if kinds[self.parents[i]] == Kind.HEADLINE
        ]
        if selected and selected.isdisjoint(headlines):
            start = min(selected)
            selected.update([i for i in headlines if i < start][-1:])
        text_indices = (i for i, kind in enumerate(kinds) if kind == Kind.TEXT)
        return "\n\n".join(
            block
            for i, block in zip(text_indices, self.page.blocks, strict=True)
            if i in selected
        )

    def _article(self) -> int | None:
        """Return the start tag index of this page's best article candidate, or None without page-specific text."""
        page, weights = self.page, [0.0] * len(self.parents)
        for i in self.own_text:
            weights[i] = (page.chars[i] - page.link_chars[i]) * (
                RECORD_WEIGHT if self.in_record[i] else 1
            )
        weights = self._summed_upwards(weights)
        if not weights[0]:
            return None
        candidates = [
            i
            for i, weight in enumerate(weights)
            if weight >= ARTICLE_SHARE * weights[0]
        ]
        containers = [
            i
            for i in candidates
            if page.kinds[i] >= Kind.CONTAINER and not self.in_record[i]
        ]
        return max(
            [i for i in containers if page.kinds[i] == Kind.ARTICLE] or containers
        )

    def _nest(self) -> Iterator[bool]:
        """Yield whether each token is inside a record, marking improperly nested classes as invalid."""
        class_stack, record_depth = [], 0
        for role, class_id in zip(self.page.roles, self.classes, strict=True):
            if class_id is None or class_id in self.invalid:
                yield record_depth > 0
                continue
            if role == self.orders[class_id][0]:
                class_stack.append(class_id)
                record_depth += class_id in self.records
            while class_stack[-1] != class_id:
                record_depth -= class_stack[-1] in self.records
                self.invalid.add(class_stack.pop())
            yield record_depth > 0
            if role == self.orders[class_id][-1]:
                record_depth -= class_stack.pop() in self.records

    def _own_text(self) -> list[int]:
        """Return the indices of page-specific text tokens, excluding template text, boilerplate and menus."""
        page = self.page
        is_boilerplate = self._furniture()
        slots = defaultdict(list)
        for i, kind in enumerate(page.kinds):
            if kind == Kind.TEXT and self.classes[i] is None and not is_boilerplate[i]:
                slots[page.roles[self.parents[i]]].append(i)

        def is_menu(slot: list[int]) -> bool:
            is_link_dense = sum(
                page.link_chars[i] for i in slot
            ) >= MENU_LINK_SHARE * sum(page.chars[i] for i in slot)
            return is_link_dense and page.kinds[self.parents[slot[0]]] != Kind.HEADLINE

        return sorted(i for slot in slots.values() if not is_menu(slot) for i in slot)

    def _furniture(self) -> list[bool]:
        """Return a boilerplate flag for each token.

        A SUSPECT element is treated as the article's wrapper instead if it contains a headline and its text is longer
        than all unflagged text combined.
        """
        kinds = self.page.kinds
        subtree_chars = self._summed_upwards(list(self.page.chars))
        headline_counts = self._summed_upwards(
            [kind == Kind.HEADLINE for kind in kinds]
        )
        flags = self._passed_downwards([kind >= Kind.SUSPECT for kind in kinds])
        unflagged_chars = sum(
            count
            for count, is_flagged in zip(self.page.chars, flags, strict=True)
            if not is_flagged
        )

        def wraps_article(i: int) -> bool:
            return (
                kinds[i] == Kind.SUSPECT
                and headline_counts[i] > 0
                and subtree_chars[i] > unflagged_chars
            )

        return self._passed_downwards(
            [
                kind >= Kind.SUSPECT and not wraps_article(i)
                for i, kind in enumerate(kinds)
            ]
        )

    def _passed_downwards(self, flags: list[bool]) -> list[bool]:
        for i, parent in enumerate(self.parents):
            flags[i] |= flags[parent]
        return flags

    def _summed_upwards(self, values: list) -> list:
        for i in range(len(values) - 1, 0, -1):
            values[self.parents[i]] += values[i]
        return values


def _parent_indices(kinds: list[int]) -> list[int]:
    """Return the start tag index of each token's enclosing element. The root is its own parent."""
    parents, stack = [], [0]
    for i, kind in enumerate(kinds):
        parents.append(stack[-1])
        if kind == Kind.END:
            stack.pop()
        elif kind != Kind.TEXT:
            stack.append(i)
    return parents
