"""Kinds of sites and sections that no corpus should hold, as terms of host names and paths.

A term may stand anywhere in its part of the address; ``^`` is a word
boundary.  After ``but`` come words that hold the term and mean something else.
"""

from __future__ import annotations

from waveshape.llm.url_rules import BlockRule

_HOSTS = {
    "gambling": """
        casino
        poker
        betting
        bets^ but alphabets^ sorbets^ gibbets^ tibets^
        ^bet365
        ^bet^ but ^bet.com
        1xbet
        sportbet
        sportsbet
        onlinebet
        sportsbook
        bookmaker
        gambling
        gamble
        jackpot
        roulette
        blackjack
        baccarat
        slots but timeslots time-slots
        bingo
        lottery
        lotto but lottoman
    """,
    "adult": """
        ^adult but ^adulted ^adult-ed ^adultlearn ^adult-learn ^adultlit ^adult-lit ^adultcare ^adult-care ^adultsocial ^adult-social young-adult
        porn but pornic^ pornichet
        ^xxx
        xxx^
        ^sex but ^sexton ^sexeducation ^sex-education ^sexualhealth ^sexual-health
        sex^ but essex^ sussex^ wessex^ middlesex^ unisex^
        hentai
        erotic
        ^nude
        ^escorts
        camgirl
        cam-girl
        milf^
        fetish
        xvideo
        hookup
    """,
    "pharmacy": """
        pills but spills pillsbury
        ^pill^
        viagra
        cialis but specialis socialis officialis commercialis
        kamagra
        levitra
        tramadol
        xanax
        steroids
        cheapmeds
        cheap-meds
        onlinepharmacy
        online-pharmacy
        canadianpharmacy
        canadian-pharmacy
        noprescription
        no-prescription
    """,
    "spam": """
        ^spam but ^spamhaus ^spamassassin ^spamcop ^spamfilter ^spam-filter anti-spam stop-spam no-spam
        linkfarm
        link-farm
        backlinks
        buylinks
        buy-links
        freetraffic
        free-traffic
        getrichquick
        get-rich-quick
        makemoneyfast
        make-money-fast
        paydayloan
        payday-loan
        replicawatch
        replica-watch
        freegiftcard
        free-gift-card
    """,
    "tracking": """
        ^ads^
        ^adserv
        ^ad-serv
        ^adclick
        ^ad-click
        ^adtrack
        ^ad-track
        ^adstrack
        adnetwork
        ad-network
        bannerads
        banner-ads
        popunder
        popads
        clicktrack
        click-track
        trackingpixel
        tracking-pixel
        doubleclick
        googlesyndication
    """,
}
_PATHS = {
    "gambling": """
        ^online^casino
        ^casino^bonus
        ^casino^games
        ^free^spins
        ^online^poker
        ^online^betting
        ^sports^betting
        ^betting^tips
        ^online^slots
    """,
    "adult": """
        ^porn but ^pornograph ^pornic
        ^xxx^
        ^hentai
        ^sex^videos
        ^adult^videos
        ^nude^pics
        ^cam^girls
    """,
    "pharmacy": """
        ^buy^viagra
        ^buy^cialis
        ^cheap^viagra
        ^cheap^cialis
        ^cheap^pills
        ^online^pharmacy
        ^no^prescription
    """,
    "spam": """
        ^buy^backlinks
        ^payday^loan
        ^make^money^fast
        ^get^rich^quick
        ^replica^watches
    """,
    "tracking": """
        ^adserver
        ^adclick
        ^adframe
        ^clicktrack
        ^click^track
        ^track^click
        ^tracking^pixel
        ^banner^ads
    """,
}


def read_rules(part: str, terms: dict[str, str]) -> tuple[BlockRule, ...]:
    """Rules for the ``host`` or the ``path`` from lines of terms by category."""
    lines = [(kind, line.partition(" but ")) for kind, text in terms.items() for line in text.splitlines() if line.strip()]
    return tuple(BlockRule(kind, part, term.strip(), tuple(spared.split())) for kind, (term, _, spared) in lines)


BLOCKED_HOSTS = read_rules("host", _HOSTS)
BLOCKED_PATHS = read_rules("path", _PATHS)
