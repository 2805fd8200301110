"""Main text of web pages, by a recurrent labeller that reads the whole page.

A page is cut into blocks: the text between tags that break a line.  Each block becomes
a vector of its tag path (names, classes and ids of the open elements), all its hashed
words and a few measures.  A bidirectional LSTM in numpy reads the blocks in page order and
decides for each, in the light of all others, whether it belongs to the article.

The network is trained in under a minute on generated pages, whose articles, menus, sidebars,
notices, adverts, forms and comments are known.  Their parts use typical words, and on many
of these pages class names say nothing or are missing, so that it learns to go by content too.
"""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter
from dataclasses import dataclass, replace
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewise.llm.labelled import sigmoid

TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>", re.S)
HIDDEN = {"script", "style", "noscript", "template", "head", "svg", "iframe", "textarea", "select", "title"}
IN_HEAD = {"base", "basefont", "bgsound", "link", "meta", "noframes", "noscript", "script", "style", "template", "title"}
RAW = {"script", "style", "textarea", "title", "iframe"}
EMPTY = {"br", "hr", "img", "meta", "link", "input", "source", "wbr", "area", "base", "col", "embed", "track"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark", "q",
          "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
FLOW = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "li", "dl", "dt", "dd", "blockquote", "pre", "figure", "figcaption", "table", "thead",
        "tbody", "tfoot", "tr", "td", "th", "header", "hgroup", "center"}
CLOSED_BY_SIBLING = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
SPACE = re.compile(r"\s+")
WORD = re.compile(r"\w+")
TELLING = ("article", "main", "nav", "footer", "aside", "form")
"""Elements whose HTML meaning tells what they hold; each has an input of its own."""
PATH, WORDS, MEASURES = 32, 96, 9 + len(TELLING)


@dataclass
class Block:
    path: tuple[str, ...]
    text: str
    linked: int
    box: int = 0
    """Number of the innermost open element that is a container rather than a part of running text."""


def blocks(page: str) -> list[Block]:
    """The visible blocks of a page, in order, with character references decoded and white space made even.

    The end tag of the head may be missing: text, or an element that cannot stand in a head, ends it.
    """
    found: list[Block] = []
    stack: list[tuple[str, str, int]] = []
    parts: list[str] = []
    linked = hidden = at = box = opened = 0
    path: tuple[str, ...] = ()

    def close() -> None:
        nonlocal linked
        text = SPACE.sub(" ", html.unescape("".join(parts))).strip()
        if text:
            found.append(Block(path, text, min(linked, len(text)), box))
        parts.clear()
        linked = 0

    while True:
        tag = TAG.search(page, at)
        piece = page[at:tag.start() if tag else len(page)]
        if stack and stack[-1][0] == "head" and (piece.strip() or tag and tag[2] and not tag[1] and tag[2].lower() not in IN_HEAD):
            stack.pop()
            hidden -= 1
        if piece and not hidden:
            if not parts or not any(not p.isspace() for p in parts):
                path = tuple(s[1] for s in stack)
                box = next((s[2] for s in reversed(stack) if s[0] not in FLOW and s[0] not in INLINE), 0)
            parts.append(piece)
            linked += len(piece) if any(s[0] == "a" for s in stack[-4:]) else 0
        if tag is None:
            break
        at, name = tag.end(), (tag[2] or "").lower()
        if not name:
            continue
        if name not in INLINE:
            close()
        if tag[1]:
            if any(s[0] == name for s in stack):
                while stack:
                    gone = stack.pop()[0]
                    hidden -= gone in HIDDEN
                    if gone == name:
                        break
        elif name not in EMPTY and not tag[3].endswith("/"):
            if name in CLOSED_BY_SIBLING and stack and stack[-1][0] == name:
                stack.pop()
            opened += 1
            stack.append((name, name + "".join("." + m.strip("\"'").lower() for m in NAMES.findall(tag[3])), opened))
            hidden += name in HIDDEN
            if name in RAW:
                end = re.compile(rf"</{name}\b", re.I).search(page, at)
                at = end.start() if end else len(page)
    close()
    return found


@lru_cache(maxsize=1 << 14)
def _token(name: str, size: int) -> np.ndarray:
    return np.random.default_rng(zlib.crc32(name.encode())).choice([-1.0, 1.0], size)


@lru_cache(maxsize=1 << 14)
def _path(path: tuple[str, ...]) -> np.ndarray:
    """Sum of the vectors of all names on the path."""
    names = {w for element in path for w in re.split(r"[^a-z0-9]+", element) if w and w not in INLINE}
    return sum((_token(w, PATH) for w in sorted(names - {"html", "body"})), np.zeros(PATH)) / 2


def _slots(text: str) -> np.ndarray:
    """The slot of each word of ``text``: its crc32 modulo ``WORDS``."""
    words = WORD.findall(text.lower())
    coded = "\n".join(words).encode("utf-8", "replace").split(b"\n") if words else []
    return np.fromiter(map(zlib.crc32, coded), np.int64, len(coded)) % WORDS


@lru_cache(maxsize=1 << 14)
def _telling(path: tuple[str, ...]) -> tuple[bool, ...]:
    tags = {element.split(".", 1)[0] for element in path}
    return tuple(tag in tags for tag in TELLING)


def block_vectors(page: list[Block]) -> np.ndarray:
    """One row per block: tag path, hashed words, measures."""
    x = np.zeros((len(page), PATH + WORDS + MEASURES), np.float32)
    plain = Counter()
    for b in page:
        plain[b.box] += len(b.text) - b.linked
    most = max(plain.values(), default=0) or 1
    for k, b in enumerate(page):
        slots = _slots(b.text)
        x[k, :PATH] = _path(b.path)
        if len(slots):
            x[k, PATH:-MEASURES] = np.bincount(slots, minlength=WORDS) * (2 / len(slots) ** 0.5)
        x[k, -MEASURES:] = (np.log1p(len(b.text)) / 5, b.linked / len(b.text), b.text[-1] in ".!?:", len(page[k - 1].text) > 80 if k else 0,
                            k / len(page), len(slots) > 8, plain[b.box] / most, k == 0 or page[k - 1].box != b.box,
                            any(e[:2] in ("h1", "h2", "h3") for e in b.path[-2:]), *_telling(b.path))
    return x


def _shapes(rng: np.random.Generator, size: int, hidden: int) -> list[np.ndarray]:
    gates = [rng.normal(0, (size + hidden) ** -0.5, (size + hidden, 4 * hidden)) for _ in range(2)]
    return [*gates, np.zeros(4 * hidden), np.zeros(4 * hidden), rng.normal(0, hidden ** -0.5, 2 * hidden), np.zeros(1)]


class BlockLabeller:
    """A bidirectional LSTM with one output per block."""

    def __init__(self, hidden: int = 16, seed: int = 2):
        self.hidden = hidden
        self.weights = _shapes(np.random.default_rng(seed), PATH + WORDS + MEASURES, hidden)

    def _read(self, x: np.ndarray, gates: np.ndarray, bias: np.ndarray, keep: bool):
        """Hidden states for x(step, page, feature), in step order; what training needs if ``keep``."""
        n, h = self.hidden, np.zeros((x.shape[1], self.hidden))
        cell, states, trace = np.zeros_like(h), np.empty((*x.shape[:2], n), np.float32), []
        entry = x @ gates[:-n] + bias
        for t in range(len(x)):
            a = entry[t] + h @ gates[-n:]
            gate, new = sigmoid(a[:, :3 * n]), np.tanh(a[:, 3 * n:])
            before, last = cell, h
            cell = gate[:, :n] * cell + gate[:, n:2 * n] * new
            out = np.tanh(cell)
            h = gate[:, 2 * n:] * out
            states[t] = h
            if keep:
                trace.append((gate, new, before, out, last))
        return states, trace

    def _learn(self, x: np.ndarray, gates: np.ndarray, trace: list, back: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradients of gates and bias, given those of the hidden states."""
        n = self.hidden
        g_gates, g_bias = np.zeros_like(gates), np.zeros(4 * n)
        dh, dc = np.zeros(back.shape[1:]), np.zeros(back.shape[1:])
        for t in reversed(range(len(x))):
            gate, new, before, out, last = trace[t]
            dh = dh + back[t]
            dc = dc + dh * gate[:, 2 * n:] * (1 - out ** 2)
            outer = np.c_[dc * before, dc * new, dh * out] * gate * (1 - gate)
            a = np.c_[outer, dc * gate[:, n:2 * n] * (1 - new ** 2)]
            g_gates += np.c_[x[t], last].T @ a
            g_bias += a.sum(0)
            dh, dc = a @ gates[-n:].T, dc * gate[:, :n]
        return g_gates, g_bias

    @staticmethod
    def _batch(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(steps forward, steps backward, order that turns one into the other) for pages padded at the end."""
        sizes = np.array([len(p) for p in pages])
        x = np.zeros((sizes.max(), len(pages), PATH + WORDS + MEASURES), np.float32)
        for k, p in enumerate(pages):
            x[:len(p), k] = p
        step = np.arange(len(x))[:, None]
        turn = np.where(step < sizes, sizes - 1 - step, step)
        return x, np.take_along_axis(x, turn[:, :, None], 0), turn

    def probabilities(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        one, two, bias1, bias2, out, offset = self.weights
        x, y, turn = self._batch(pages)
        ahead, _ = self._read(x, one, bias1, False)
        behind, _ = self._read(y, two, bias2, False)
        p = sigmoid(ahead @ out[:self.hidden] + np.take_along_axis(behind @ out[self.hidden:], turn, 0) + offset)
        return [p[:len(page), k] for k, page in enumerate(pages)]

    def train(self, pages: list[np.ndarray], labels: list[np.ndarray], epochs: int = 6, batch: int = 32, seed: int = 1) -> BlockLabeller:
        rng, n, step = np.random.default_rng(seed), self.hidden, 0
        first, second = [np.zeros_like(w) for w in self.weights], [np.zeros_like(w) for w in self.weights]
        for epoch in range(epochs):
            mixed = rng.permutation(len(pages))
            alike = mixed[np.argsort([len(pages[r]) // 12 for r in mixed], kind="stable")]  # little padding
            groups = np.array_split(alike, max(1, len(pages) // batch))
            for rows in (groups[g] for g in rng.permutation(len(groups))):
                one, two, bias1, bias2, out, offset = self.weights
                x, y, turn = self._batch([pages[r] for r in rows])
                target, real = np.zeros(x.shape[:2]), np.zeros(x.shape[:2])
                for k, r in enumerate(rows):
                    target[:len(labels[r]), k], real[:len(labels[r]), k] = labels[r], 1
                ahead, trace1 = self._read(x, one, bias1, True)
                behind, trace2 = self._read(y, two, bias2, True)
                behind = np.take_along_axis(behind, turn[:, :, None], 0)
                both = np.concatenate([ahead, behind], axis=2)
                error = (sigmoid(both @ out + offset) - target) * real / real.sum()
                back = error[:, :, None] * out
                g1, b1 = self._learn(x, one, trace1, back[:, :, :n])
                g2, b2 = self._learn(y, two, trace2, np.take_along_axis(back[:, :, n:], turn[:, :, None], 0))
                step += 1
                for k, g in enumerate((g1, g2, b1, b2, np.einsum("tp,tph->h", error, both), error.sum(keepdims=True)[0])):
                    first[k] = 0.9 * first[k] + 0.1 * g
                    second[k] = 0.99 * second[k] + 0.01 * g * g
                    self.weights[k] = self.weights[k] - 0.02 * (1 - epoch / epochs) * (first[k] / (1 - 0.9 ** step)) / (
                        np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-8)
        return self


# Typical phrases of the parts around an article, in English, German, French and Spanish.
PHRASES = {
    "menu": "Home|News|Sport|Culture|About us|Contact|Products|Shop|Log in|Search|Archive|Startseite|Nachrichten|Kultur|Über uns|Kontakt|Produkte|"
            "Anmelden|Suche|Accueil|Actualités|À propos|Boutique|Connexion|Recherche|Inicio|Noticias|Quiénes somos|Contacto|Tienda|Buscar",
    "notice": "We use cookies to improve your experience on this site|Accept all|By continuing you agree to our privacy policy|Subscribe to our newsletter|"
              "Sign up and get updates in your inbox|Wir verwenden Cookies|Alle akzeptieren|Sie stimmen der Datenschutzerklärung zu|Newsletter abonnieren|"
              "Nous utilisons des cookies|Tout accepter|Vous acceptez notre politique de confidentialité|Abonnez-vous à notre newsletter|"
              "Utilizamos cookies en este sitio|Aceptar todas|Acepta nuestra política de privacidad|Suscríbete a nuestro boletín",
    "advert": "Advertisement|Sponsored|Buy now and save 50%|Special offer, order today|Free shipping on all orders|Limited time deal|Anzeige|Jetzt kaufen und sparen|"
              "Kostenloser Versand|Nur heute im Angebot|Publicité|Achetez maintenant|Livraison gratuite|Offre spéciale|Publicidad|Compra ahora|Envío gratis|Oferta especial",
    "related": "Related articles|Read more|Most read|You may also like|Popular posts|Recent posts|Follow us|Tags|Share this|Mehr zum Thema|Meistgelesen|Weiterlesen|"
               "Folgen Sie uns|À lire aussi|Les plus lus|Lire la suite|Suivez-nous|Artículos relacionados|Lo más leído|Leer más|Síguenos",
    "form": "Your name|Email address|Password|Message|Send|Submit|Leave a comment|Ihr Name|E-Mail-Adresse|Passwort|Nachricht|Absenden|Votre nom|Adresse e-mail|"
            "Mot de passe|Envoyer|Su nombre|Correo electrónico|Contraseña|Mensaje|Enviar",
    "comment": "Thanks for this great article|I do not agree with you|Reply|says|2 hours ago|I think the author is wrong|Nice post|Danke für den Artikel|Antworten|"
               "Ich bin anderer Meinung|sagt|Merci pour cet article|Répondre|Je ne suis pas d'accord|Gracias por el artículo|Responder|No estoy de acuerdo",
    "footer": "Copyright 2020|All rights reserved|Terms of use|Privacy|Imprint|Sitemap|Powered by|Alle Rechte vorbehalten|Impressum|Datenschutz|AGB|Tous droits réservés|"
              "Mentions légales|Plan du site|Todos los derechos reservados|Aviso legal|Mapa del sitio",
}
COMMON = {
    "en": "the of and to in is that was for it with as his on be at by had not are but from or have they which one were all there when",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat dass sie nach",
    "fr": "de la le et les des en un du une que est pour qui dans a par plus pas au sur ne se ce il sont avec son elle mais",
    "es": "de la que el en y a los del se las por un para con no una su al lo como más o pero sus le ha me si sin",
}
# Elements that usually hold each part, and the names they usually carry.
HOLDERS = {
    "menu": ("nav", "header", "ul"), "notice": ("div", "section"), "advert": ("div", "aside"), "related": ("aside", "div", "section"),
    "form": ("form",), "comment": ("section", "div", "ol"), "footer": ("footer",), "article": ("article", "main", "div", "section"),
}
NAMED = {
    "menu": "nav menu navigation main-nav breadcrumb top header", "notice": "cookie notice consent popup newsletter alert banner",
    "advert": "ad ads advert promo sponsored banner", "related": "sidebar related widget recommended share social", "form": "form login search contact",
    "comment": "comments comment commentlist discussion replies", "footer": "footer site-footer bottom legal", "article": "content post entry article body main-text",
}
MARK = "\ue000"


def training_pages(count: int, seed: int = 7) -> list[tuple[list[Block], np.ndarray]]:
    """Made-up pages as blocks with labels: 1 in the article, 0 elsewhere.

    A page names its elements in the usual way, with names that say nothing, or not at all.
    """
    rng = np.random.default_rng(seed)
    pick = lambda options: options[rng.integers(len(options))]
    letters = np.array(list("abcdeghiklmnoprstuüéñ"))
    pool = ["".join(letters[rng.integers(0, len(letters), n)]) for n in rng.integers(3, 10, 20_000)]
    coined = lambda: pick(pool)
    phrases, names = {k: v.split("|") for k, v in PHRASES.items()}, {k: v.split() for k, v in NAMED.items()}
    common = [v.split() for v in COMMON.values()]
    typical = [w for part in phrases.values() for phrase in part for w in phrase.split()]

    def page() -> str:
        naming, semantic, usual = rng.choice(["usual", "other", "none"], p=[0.4, 0.4, 0.2]), rng.random() < 0.6, pick(common)

        def prose(low: int, high: int) -> str:
            draws = rng.random((rng.integers(low, high), 2)).tolist()
            lists = ((usual if kind < 0.45 else typical if kind > 0.97 else pool, at) for kind, at in draws)
            return " ".join(words[int(at * len(words))] for words, at in lists)

        def held(part: str, inner: str) -> str:
            tag = pick(HOLDERS[part]) if semantic or part == "form" else "div"
            name = pick(names[part]) if naming == "usual" else coined() if naming == "other" else ""
            return f"<{tag} class='{name}'>{inner}</{tag}>" if name else f"<{tag}>{inner}</{tag}>"

        def said(part: str) -> str:
            if (naming == "usual" or semantic and part == "footer") and rng.random() < 0.3:  # nothing but the element tells
                return prose(2, 25) + pick(("", "."))
            return " ".join(pick(phrases[part]) for _ in range(rng.integers(1, 3))) + (" " + prose(1, 15) if rng.random() < 0.4 else "") + pick(("", "", "."))

        def links(part: str, low: int, high: int) -> str:
            return "<ul>" + "".join(f"<li><a href=/>{pick(phrases[part]) if rng.random() < 0.6 else prose(1, 7)}</a></li>"
                                    for _ in range(rng.integers(low, high))) + "</ul>"

        def extra(part: str) -> str:
            few = range(rng.integers(1, 4))
            if part == "menu":
                return held(part, links(part, 2, 9))
            if part == "related":
                return held(part, f"<h3>{pick(phrases[part])}</h3>" + (links(part, 1, 7) if rng.random() < 0.7 else f"<p>{said(part)}</p>"))
            if part == "form":
                return held(part, "".join(f"<label>{pick(phrases[part])}</label><input>{pick(('', '<br>'))}" for _ in few) + f"<button>{pick(phrases[part])}</button>")
            if part == "comment":
                one = lambda: f"<{inner}><b>{coined()}</b> {pick(phrases[part])}<p>{said(part)} {prose(0, 40)}</p></{inner}>"
                inner = pick(("div", "li", "article")) if semantic else "div"
                return held(part, pick(("", "<h3>Comments</h3>", "<h3>Kommentare</h3>", "<h3>Commentaires</h3>", "<h3>Comentarios</h3>")) + "".join(one() for _ in few))
            return held(part, said(part) if rng.random() < 0.5 else "".join(f"<p>{said(part)}</p>" for _ in few))

        def article() -> str:
            made = [f"<{h}>{MARK}{prose(2, 11)}</{h}>" for h in (pick(("h1", "h1", "h2")),) if rng.random() < 0.93]
            for _ in range(rng.integers(1, 20)):
                kind = pick(("p",) * 7 + ("h2", "li", "blockquote", "td", "br"))
                text = prose(1, 10) if kind == "h2" or rng.random() < 0.2 else prose(8, 110) + "."
                text = MARK + (f"<a href=/>{text[:len(text) // 3]}</a>{text[len(text) // 3:]}" if rng.random() < 0.1 else text)
                made.append({"li": f"<ul><li>{text}</li></ul>", "td": f"<table><tr><td>{text}</td></tr></table>", "br": f"{text}<br>"}.get(kind, f"<{kind}>{text}</{kind}>"))
                if rng.random() < 0.03:
                    made.append(extra(pick(("advert", "notice", "related"))))
            return held("article", "".join(made))

        some = lambda parts, most: "".join(extra(pick(parts)) for _ in range(rng.integers(0, most)))
        start = (extra("menu") if rng.random() < 0.8 else "") + some(("notice", "advert", "related", "form", "menu"), 3)
        end = some(("notice", "advert", "related", "form", "comment", "comment"), 4) + (extra("footer") if rng.random() < 0.8 else "")
        whole = start + article() + end
        return f"<div class='{coined()}'>{whole}</div>" if rng.random() < 0.4 else whole

    pages = []
    for _ in range(count):
        found = blocks(page())
        label = np.array([b.text.startswith(MARK) for b in found], float)
        pages.append(([replace(b, text=b.text.lstrip(MARK)) for b in found], label))
    return pages


@lru_cache(maxsize=2)
def trained_labeller(pages: int = 6000) -> BlockLabeller:
    made = training_pages(pages)
    return BlockLabeller().train([block_vectors(b) for b, _ in made], [y for _, y in made])


def main_texts(pages: list[str], labeller: BlockLabeller, batch_blocks: int = 20_000) -> list[str]:
    """The article of every page: its blocks joined by single spaces; empty if there is none."""
    parsed = [blocks(p) for p in pages]
    texts, group, order = [""] * len(pages), [], sorted((k for k, b in enumerate(parsed) if b), key=lambda k: len(parsed[k]))
    for i, k in enumerate(order):
        group.append(k)
        if i + 1 == len(order) or (len(group) + 1) * len(parsed[order[i + 1]]) > batch_blocks:
            for j, p in zip(group, labeller.probabilities([block_vectors(parsed[j]) for j in group])):
                texts[j] = " ".join(b.text for b, y in zip(parsed[j], p) if y >= 0.5)
            group = []
    return texts


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``(<id_col>, <url_col>, text, n_chars)`` per row of ``pages``.

    ``text`` is the whole article without menus, headers, footers, sidebars, notices, adverts, forms, comments
    and markup; ``n_chars`` counts its code points.  Null and empty pages give an empty text, and text without any markup
    is one block like others.
    """
    labeller = trained_labeller()
    chosen = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))

    def extract(batches):
        for batch in batches:
            texts = []
            for at in range(0, len(batch), 500):
                texts += main_texts([p or "" for p in batch.column(2).slice(at, 500).to_pylist()], labeller)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["id", "url", "text"])

    found = chosen.mapInArrow(extract, chosen.select("id", "url", F.lit("").alias("text")).schema)
    return found.select(F.col("id").alias(id_col), F.col("url").alias(url_col), "text", F.length("text").cast("long").alias("n_chars"))
